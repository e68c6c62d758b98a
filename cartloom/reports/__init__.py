"""Dashboard metrics for traffic, shoppers, customer journeys, sales and input data quality."""
