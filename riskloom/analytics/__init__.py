"""Statistics over the anonymous profiles and the billed costs."""
