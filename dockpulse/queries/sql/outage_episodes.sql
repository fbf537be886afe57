SELECT * FROM episodes WHERE state IN ('empty', 'full', 'closed')
