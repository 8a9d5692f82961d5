SELECT * EXCLUDE (dataflow_id, dataflow_name, obs_value_raw, obs_status_code, obs_status_label, obs_comment)
FROM ${stage_business_structure}
WHERE obs_value IS NOT NULL
