SELECT matched_loans AS row_count, first_matched_month::VARCHAR AS min_period, last_matched_month::VARCHAR AS max_period
FROM ${fx_qa_report}
