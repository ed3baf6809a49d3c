"""Training, evaluating, deploying and applying the cost model and the risk classifier."""
