"""Feature engineering, training, tuning and scoring for the campaign success classifier."""
