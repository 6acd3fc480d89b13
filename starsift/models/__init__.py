"""The sentiment classifier and the rating model, with their baselines and tuning."""
