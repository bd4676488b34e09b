"""Column functions for rendering: timestamps, padding, HTML escaping, templates."""
