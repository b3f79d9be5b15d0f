"""A fake CRM service with dummy credentials that runs in-process in the calling task."""

import json
import re
from urllib.parse import unquote_plus

from tests.support import CONTACTS, at
from tideline import CrmService
from tideline.session import register_pickle_by_value


def contact_service(request, sent=None):
    """Serve 40 contacts modified one minute apart, at most ``sent`` per query. Job IDs encode the query range."""
    request_text = unquote_plus(request.full_url) + (request.data or b"").decode()
    if "/token" in request_text:
        return 200, '{"access_token": "token"}'
    if "/sobjects" in request_text:
        fields = [{"name": name} for name in CONTACTS.column_names]
        return 200, json.dumps({"sobjects": [{"name": "Contact"}], "fields": fields})
    bounds = {">": "0", "<=": "0" if "= null" in request_text else "9"} | dict(
        re.findall(r"(>|<=) ?([\d:.TZ-]+)", request_text)
    )
    lower, upper = bounds.values()
    timestamps = {minute: f"{at(minute).isoformat()}.000Z" for minute in range(40)}
    records = [
        {"Id": f"c{n:02}", "LastModifiedDate": ts}
        for n, ts in timestamps.items()
        if lower < ts <= upper
    ]
    if "locator" in request_text:
        return 400, ""
    if "/results" in request_text:
        lines = [
            f"{record['Id']},,{record['LastModifiedDate']},"
            for record in records[:sent]
        ]
        return 200, "\n".join([",".join(CONTACTS.column_names), *lines])
    if "/jobs" in request_text:
        return 200, json.dumps({"id": f">{lower}<={upper}", "state": "JobComplete"})
    return 200, json.dumps(
        {"totalSize": len(records), "done": True, "records": records[:sent]}
    )


def scripted_service(transport=contact_service) -> CrmService:
    register_pickle_by_value("tests")
    return CrmService(
        "https://crm.invalid",
        "id",
        "hush",
        transport=transport,
        sleep=lambda seconds: None,
    )
