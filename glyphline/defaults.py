"""Default job settings."""

# Pixels per image (14 x 14).
IMAGE_WIDTH = 196

# Per-class summaries are collected or broadcast, so data with more classes than this is rejected.
MAX_CLASSES = 500_000

# The model shared by all scopes. Any other model serves the scope of the same name.
SHARED_MODEL = "main"

# Training, validation and serving: inverse L1 regularization strength, number of cross-validation folds,
# maximum drop in macro precision allowed when promoting a candidate, and the polling and retraining intervals.
C_VALUE = 0.01
FOLDS = 5
GATE_MARGIN = 0.5
POLL_INTERVAL = "1 second"
RETRAIN_INTERVAL = "60 seconds"

# Model version lifecycle stages, in order.
GENERATED = "GENERATED"
VALIDATED = "VALIDATED"
DEPLOYED = "DEPLOYED"
DEPRECATED = "DEPRECATED"
STAGES = (GENERATED, VALIDATED, DEPLOYED, DEPRECATED)
