SELECT * FROM {{student_focus}}
