"""Build point-in-time features, labels and the feature table from auctions and parsed sources.

Feature functions take the output of `register.add_asof_date`, which has one row per auction, and
return the same rows with feature columns added. Auctions with no source data get null features.
"""
