"""The grant ledger, which tracks authorisation requests and their expiring access tokens.

A request is identified by its `state_code` and is pending while it has no `access_token`. The
ledger has no primary key, so identical rows represent separate requests.
"""
