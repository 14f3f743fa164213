"""Service-wide configuration constants, also used as defaults for configurable operators."""

# Hindcast and forecast windows, in days. A few buffer days are also scored, so that a gap in the
# features still leaves a full week.
HINDCAST_DAYS = 14
FORECAST_DAYS = 7
FORECAST_BUFFER_DAYS = 2

# Minimum and maximum days of history in an hourly request.
MIN_PAST_DAYS = 14
MAX_PAST_DAYS = 360

# Fraction of each station's rows used for training in the chronological train/test split.
TRAIN_FRACTION = 0.8

# Minimum training rows for a baseline model and for a comparison, and minimum rows with all lags for a lag model.
MIN_TRAIN_ROWS = 10
MIN_COMPARE_ROWS = 12
MIN_LAG_ROWS = 12

# A sensor is flagged as stuck after this many consecutive labelled days with an identical mean.
MIN_STUCK_DAYS = 3

# Number of trees per forest, and the random seed.
NUM_TREES = 400
SEED = 42
