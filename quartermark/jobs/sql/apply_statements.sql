SELECT * FROM {{ single_step: step = 3 }}
