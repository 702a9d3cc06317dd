"""Statistical and predictive models trained on the two star schemas."""
