"""Account state expressions. An account with a null ``is_deleted`` is neither live nor deleted."""

LIVE = "(is_deleted = false)"
DELETED = "(is_deleted = true)"
DISABLED = "(is_active = false)"
LIVE_AND_ACTIVE = f"({LIVE} AND is_active = true)"

# The date the deletion was detected, falling back to the account's last change date.
DEPARTURE_DATE = "coalesce(deleted, changed)"

# The account is either live, or deleted with a known departure date.
HAS_KNOWN_LIFECYCLE = f"({LIVE} OR ({DELETED} AND {DEPARTURE_DATE} IS NOT NULL))"
