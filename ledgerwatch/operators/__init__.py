"""DataFrame transformations for cleaning, feature engineering, detection and reporting."""
