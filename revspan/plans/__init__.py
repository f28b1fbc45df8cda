"""Revenue model table definitions and the builds that write them in layers."""
