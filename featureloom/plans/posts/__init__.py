"""Social posts about airlines: corpus statistics, text features and sentiment models."""
