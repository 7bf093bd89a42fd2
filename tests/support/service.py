"""A fake form service that serves two synthetic activities."""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark import cloudpickle

import tests
from fieldwright.sources.service import FormService, Page, ServiceError
from tests.support.world import at, line, make_usage_report, requisition

cloudpickle.register_pickle_by_value(tests)

# Activity GUID -> (creation time in minutes after START_TIME, payload).
ACTIVITIES = {
    "use": (1, make_usage_report("req", line("A", "2"), CreatedOn=at(1).isoformat())),
    "req": (6, requisition(line("A", "5"), CreatedOn=at(6).isoformat())),
}


@dataclass
class FakeService(FormService):
    """Logs each request to a file and simulates failures for the requests listed in `broken`."""

    log: str
    broken: tuple = ()

    def list_activities(self, start, end):
        with open(f"{self.log}.lists", "a") as log:
            log.write(f"{start}/{end}\n")
        if ("down", end) in self.broken:
            raise ServiceError("failed 20 times")
        if end in self.broken:
            return [Page("[]"), Page('{"Fault":"session closed"}')]
        guids = [
            guid
            for guid, (minute, _) in ACTIVITIES.items()
            if start <= at(minute) <= end
        ]
        return [
            Page(json.dumps([{"GUID": guid, "Consecutive": guid} for guid in guids]))
        ]

    def activity(self, guid):
        return self._answer(guid, ACTIVITIES.get(guid, (None, None))[1])

    def location(self, location_guid):
        is_known = location_guid == "site"
        return self._answer(location_guid, is_known and {"Values": [{"Value": "CC-7"}]})

    def requests(self):
        with open(self.log) as log:
            return sorted(log.read().split())

    def windows(self):
        with open(f"{self.log}.lists") as log:
            return sorted(
                tuple(map(datetime.fromisoformat, row.strip().split("/")))
                for row in log
            )

    def _answer(self, key, body):
        with open(self.log, "a") as log:
            log.write(f"{key}\n")
        if key in self.broken:
            raise ServiceError("timed out")
        return json.dumps(body) if body else None
