"""A made-up feed for tests: one record for each run date, and a note of every request."""

import datetime as dt
import os
import uuid


class NotedFeed:
    """Answers every date; fails once for the date named by ``fails_once``."""

    def __init__(self, options):
        self.notes, self.fails_once = options["notes"], options.get("fails_once")

    def fetch(self, run_date):
        asked = f"{self.notes}/{run_date.isoformat()}"
        again = os.path.isdir(asked)
        os.makedirs(asked, exist_ok=True)
        open(f"{asked}/{uuid.uuid4().hex}", "w").close()
        if run_date.isoformat() == self.fails_once and not again:
            raise RuntimeError("the feed is down")
        body = f'[{{"date": "{run_date.isoformat()}", "product_id": {run_date.day}}}]'
        yield run_date.toordinal(), run_date, 0, dt.datetime(2021, 9, 9), 200, body
