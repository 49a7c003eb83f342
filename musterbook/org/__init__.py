"""The organisation chart derived from each account's manager, and the reports built on it.

An account's management chain follows manager references transitively through live accounts. It
ends at a null, unknown or non-live manager, or just before a cycle would repeat an account.
"""
