strptime(file_path[:25], 'year=%Y/month=%m/day=%d')::DATE
