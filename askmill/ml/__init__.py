"""Feature engineering, clustering and predictive models."""
