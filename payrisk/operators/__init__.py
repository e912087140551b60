"""DataFrame transformations and the feature estimators built on them."""
