SELECT e.employee_id, m.employee_id AS mentor_id,
       {'first_name': e.first_name, 'second_name': e.second_name} AS employee,
       {'first_name': m.first_name, 'second_name': m.second_name} AS mentor
FROM employees e JOIN employees m ON list_contains(e.mentors, m.login)
