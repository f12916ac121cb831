"""Customer credit-risk scoring from payment transactions, built on PySpark."""

__version__ = "0.1.0"

# Default random seed for data splits, clustering, hyperparameter search and model training.
SEED = 42
