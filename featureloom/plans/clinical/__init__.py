"""Clinical record jobs, from ingesting manually entered data to predicting a diagnosis."""
