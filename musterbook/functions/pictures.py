"""SQL expressions for avatar URLs and content hashes."""

from urllib.parse import quote

from musterbook.functions.sql import text_literal

# The requested avatar size, and the chunk size used to compare images.
AVATAR_PIXELS = 40
CHUNK_BYTES = 4096


def avatar_url(email: str, service_url: str, pixels: int = AVATAR_PIXELS) -> str:
    """Build the avatar URL for an email address (case-insensitive) under ``service_url``."""
    query = f"?d={quote(service_url, safe='')}&s={pixels}"
    return f"concat({text_literal(service_url)}, md5(lower({email})), {text_literal(query)})"


def chunk_digests(content: str, chunk_bytes: int = CHUNK_BYTES) -> str:
    """Compute the MD5 of each chunk of a binary value; an empty array for null or empty input."""
    starts = f"sequence(1, length(bytes), {chunk_bytes})"
    per_chunk = f"transform({starts}, at -> md5(substr(bytes, at, {chunk_bytes})))"
    # Binding the value to a lambda variable copies it out of its row once, not once per chunk.
    digests = f"transform(array({content}), bytes -> {per_chunk})[0]"
    return f"if(length({content}) > 0, {digests}, CAST(array() AS ARRAY<STRING>))"
