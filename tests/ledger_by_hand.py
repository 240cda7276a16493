"""The ledger's rules applied one call at a time, to hold the bulk versions against."""

from __future__ import annotations

from datetime import timedelta

RETENTION = timedelta(days=30)
TOKEN_TTL = timedelta(seconds=85_536)
LEDGER_COLUMNS = ("state_code", "entered_dt", "access_token", "expire_dt")


def reference_apply_calls(
    ledger: list[dict], calls: list[dict], purging: bool
) -> tuple[list, list]:
    """The (call_id, call_type, answer) of each call, and the ledger rows at the end."""
    rows = [{name: row.get(name) or None for name in LEDGER_COLUMNS} for row in ledger]
    distinct = {call["call_id"]: call for call in calls}.values()
    answers = []
    for call in sorted(distinct, key=lambda call: (call["called_at"], call["call_id"])):
        now, kind = call["called_at"], call["call_type"] or None
        state, token = call.get("state_code"), call.get("access_token")
        if kind == "fulfil" and purging:
            rows = [
                row for row in rows if (row["entered_dt"] or now) >= now - RETENTION
            ]
        pending = [
            r
            for r in rows
            if state and r["state_code"] == state and not r["access_token"]
        ]

        answer = "Error"
        if kind == "register":
            answer = "Success" if state else "No value"
            if state:
                rows.append(dict(zip(LEDGER_COLUMNS, (state, now, None, None))))
        elif kind == "check":
            answer = "Valid" if len(pending) == 1 else "Invalid"
        elif kind == "fulfil":
            answer = "Stored" if token and len(pending) == 1 else "Skipped"
            if answer == "Stored":
                pending[0].update(access_token=token, expire_dt=now + TOKEN_TTL)
        elif kind == "fetch":
            usable = any(
                row["access_token"] and (row["expire_dt"] or now) > now for row in rows
            )
            answer = "Active" if usable else "NoActive"
        answers.append((call["call_id"], kind, answer))
    return answers, [tuple(row.values()) for row in rows]
