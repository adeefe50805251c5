"""Published, user-facing outputs."""
