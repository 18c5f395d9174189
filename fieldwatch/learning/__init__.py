"""Models trained on the corpus. Predictive models are evaluated on a time-based holdout set."""
