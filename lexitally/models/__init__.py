"""Models that are trained on word counts and saved for later use."""
