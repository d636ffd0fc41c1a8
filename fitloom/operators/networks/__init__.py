"""Image classifiers: architectures, data-parallel training with checkpointing, and hyperparameter search."""
