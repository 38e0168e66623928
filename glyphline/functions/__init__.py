"""Column expressions for numbers, images and CSV records, plus executor-side linear algebra."""
