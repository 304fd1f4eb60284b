SELECT DISTINCT view_id FROM view_registry WHERE view_id IS NOT NULL
