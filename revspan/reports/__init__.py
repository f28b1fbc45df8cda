"""Reports on the bridge, the star schema and the model's options."""
