SELECT username, ancestor, depth FROM {{reporting_walks}} WHERE depth > 0
