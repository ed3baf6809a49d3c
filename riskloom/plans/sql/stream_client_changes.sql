SELECT * FROM ${apply_client_changes}
