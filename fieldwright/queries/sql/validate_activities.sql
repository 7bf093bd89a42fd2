SELECT guid, kind, status, reason FROM judged_activities
