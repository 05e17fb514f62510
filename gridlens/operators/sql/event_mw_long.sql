-- Called and delivered MW per event in long form.
SELECT event_id, try_strptime(event_date, '%Y-%m-%d')::DATE AS event_date, 'mw_called' AS metric, mw_called AS mw
FROM dr_events
UNION ALL
SELECT event_id, try_strptime(event_date, '%Y-%m-%d')::DATE, 'mw_delivered', mw_delivered
FROM dr_events
