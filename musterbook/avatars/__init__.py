"""Distinguish custom avatars from the placeholder image using content fingerprints."""
