"""Business logic for the inspection data, implemented as DataFrame transformations."""
