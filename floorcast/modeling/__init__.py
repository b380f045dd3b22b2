"""Splits, transforms, feature selection and boosted-tree models.

Every pass over the auction data runs as a Spark job. Only fitted parameters and scores are
collected to the driver; their size depends on the features and search budget, not the data volume.
"""
