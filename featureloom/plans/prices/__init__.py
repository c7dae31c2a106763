"""Price bars and social mentions, from raw data ingestion to forecasting the daily price direction."""
