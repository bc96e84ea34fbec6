"""Default job settings. Existing captures and shards follow these conventions."""

# Class labels for packed images and their backgrounds.
DEFAULT_LABEL = 1002
DEFAULT_BACKGROUND_LABEL = 1003

# A background image (the scene without its subject) has this marker in its path. The remap is the
# FROM:TO substitution that turns an image's path into its background's path.
BACKGROUND_MARKER = "_empty_"
DEFAULT_REMAP = "_rgb:_empty_rgb"

# Samples per class in a merge, and the random seed used for sampling.
DEFAULT_QUOTA = 1000
DEFAULT_SEED = 42

# JPEG quality of converted captures.
DEFAULT_QUALITY = 92
