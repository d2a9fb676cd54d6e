"""Default settings for the photo jobs. Each can be overridden through an operator argument."""

# Dataset: file extension, typical photo height and width, and number of classes.
PHOTO_EXTENSION = ".jpg"
PHOTO_SIZE = (100, 100)
N_CLASSES = 131

# Network: input height and width, inference batch size, and feature vector dimension.
INPUT_SIZE = (224, 224)
BATCH_SIZE = 16
FEATURE_DIM = 1280

# Number of principal components retained by PCA.
N_COMPONENTS = 42

# Shards per rebalanced dataset, commits per resumable run, and photos sampled for a trial run.
N_SHARDS = 20
N_CHUNKS = 16
TRIAL_SAMPLE_SIZE = 300

# Bucket folder containing training photos, and the path substring that identifies holdout photos.
TRAIN_FOLDER = "train"
HOLDOUT_PATH_MARKER = "/test/"
