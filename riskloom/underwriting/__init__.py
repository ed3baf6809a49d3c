"""Score applicants and clients with the deployed models and persist the results."""
