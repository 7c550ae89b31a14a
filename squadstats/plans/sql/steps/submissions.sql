SELECT DISTINCT ON (submission_id) *
FROM form_submissions
