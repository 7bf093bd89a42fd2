-- The valid activities whose guid is on no document.
SELECT * FROM judged_activities
ANTI JOIN erp_documents ON activity_guid = guid
WHERE status = 'valid'
