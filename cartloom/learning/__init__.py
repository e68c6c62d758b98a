"""Models trained on ratings and logs. Data that scales with the number of users or items is stored in tables."""
