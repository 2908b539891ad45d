SELECT file_name, line_no, feed, fault AS reason, line_text FROM judged_lines WHERE fault IS NOT NULL
