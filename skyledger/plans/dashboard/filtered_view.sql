SELECT request_id, pos, series.* EXCLUDE (pos)
FROM view_requests JOIN $ordered_series AS series USING (location_id)
WHERE pos BETWEEN coalesce(start_pos, pos) AND coalesce(end_pos, pos)
    AND category IN ('All', weather_category)
