SELECT * FROM debit_leg
