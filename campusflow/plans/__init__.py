"""Reports, views, dashboards and analytics built from the operators."""
