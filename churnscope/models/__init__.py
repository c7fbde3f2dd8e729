"""Models: feature preparation, scaling, label coding, split, isolation forest, classifiers."""
