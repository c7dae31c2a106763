"""Group-aware features, recidivism models and risk score evaluation for screened defendants."""
