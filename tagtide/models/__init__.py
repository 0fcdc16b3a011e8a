"""Models trained on posts: feature engineering, training, scoring and evaluation."""
