SELECT * FROM {{student_trend}}
