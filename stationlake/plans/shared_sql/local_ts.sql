timezone('America/Sao_Paulo', timezone('UTC', ts))
