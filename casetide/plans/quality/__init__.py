"""Data quality checks on the inputs."""
