FROM ${yearly_smb_metrics}
