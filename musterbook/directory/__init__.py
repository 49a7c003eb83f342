"""Process directory entries and keep the account mirror in sync with them."""
