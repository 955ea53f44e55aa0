"""Machine learning models trained on the audited portion of a migration."""
