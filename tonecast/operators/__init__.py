"""DataFrame operators: corpus preparation, features and model, reports and
term analytics."""
