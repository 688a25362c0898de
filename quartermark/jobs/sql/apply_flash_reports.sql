SELECT * FROM {{ single_step: step = 2 }}
