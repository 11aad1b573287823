"""The sports-federation model and the jobs built on it."""
