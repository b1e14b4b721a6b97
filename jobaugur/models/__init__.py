"""Model training and scoring. Each segment has its own model, independent of the jobs in other segments."""
